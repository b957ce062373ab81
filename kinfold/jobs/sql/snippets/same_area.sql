-- Records a and b of a table that share postal code and state.
SELECT a, b FROM {0} a JOIN {0} b USING (address_zip5, address_state) WHERE a.id < b.id
