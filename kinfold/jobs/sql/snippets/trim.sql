-- Without ASCII white space at either end; null if nothing is left.
nullif(regexp_replace({0}, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '')
