-- Chronic conditions of each coded admission, by the study's ICD-10 code lists.
-- uses: icd10_code_table
SELECT hadm_id,
       max(1) FILTER (regexp_matches(icd_codes, 'I10|I11|I12|I13|I14|I15|I16|I70')) AS hypertension_present,
       max(1) FILTER (regexp_matches(icd_codes, 'I50|I110|I27|I42|I43|I517')) AS heart_failure_present,
       max(1) FILTER (regexp_matches(icd_codes, 'J41|J42|J43|J44|J45|J46|J47')) AS copd_present,
       max(1) FILTER (regexp_matches(icd_codes, 'J841')) AS asthma_present,
       max(1) FILTER (regexp_matches(icd_codes, 'I20|I21|I22|I23|I24|I25')) AS cad_present,
       coalesce(max(1) FILTER (regexp_matches(icd_codes, 'N181')),
                max(2) FILTER (regexp_matches(icd_codes, 'N182')),
                max(3) FILTER (regexp_matches(icd_codes, 'N183')),
                max(4) FILTER (regexp_matches(icd_codes, 'N184')),
                max(5) FILTER (regexp_matches(icd_codes, 'N185|N186'))) AS ckd_stages,
       coalesce(max(1) FILTER (regexp_matches(icd_codes, 'E08|E09|E10')),
                max(2) FILTER (regexp_matches(icd_codes, 'E11')),
                max(1) FILTER (regexp_matches(icd_codes, 'E13'))) AS diabetes_types,
       max(1) FILTER (
           regexp_matches(icd_codes, 'L943|M05|M06|M08|M30|M310|M311|M312|M313|M32|M33|M34|M35|M45|M461|M468|M469')
           OR right(icd_codes, 4) IN ('L940', 'L941', 'M120', 'M123')
       ) AS connective_disease
FROM icd10_code_table
GROUP BY hadm_id
