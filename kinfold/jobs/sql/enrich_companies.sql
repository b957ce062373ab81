WITH
    sic AS (
        SELECT sic_code, min(sic_description) AS sic_description, min(sic_sector) AS sic_sector
        FROM industry_codes GROUP BY ALL
    ),
    naics AS (SELECT naics_code, min(naics_description) AS naics_description FROM industry_codes
        GROUP BY ALL),
    figures AS (
        SELECT * FROM firmographics
        QUALIFY row_number() OVER (
            PARTITION BY duns_number ORDER BY updated_at DESC NULLS LAST, received_at DESC,
                report_id DESC
        ) = 1
    )
SELECT id, company_name_std, c.sic_code, sic_description, sic_sector, c.naics_code,
    naics_description,
    c.duns_number, revenue, employee_count, industry_segment,
    sic.sic_code IS NOT NULL AS _sic_enriched,
    naics.naics_code IS NOT NULL AS _naics_enriched,
    report_id IS NOT NULL AS _firmographics_enriched
FROM standardize_companies c
LEFT JOIN sic USING (sic_code) LEFT JOIN naics USING (naics_code)
LEFT JOIN figures USING (duns_number)
