-- Infections on admission and hospital infections, by the study's ICD-10 code lists.
SELECT hadm_id,
       max(1) FILTER (seq_num <= 3 AND regexp_matches(icd_code, 'J09|J1|J85|J86')) AS pneumonia,
       max(1) FILTER (seq_num <= 3 AND regexp_matches(icd_code, 'N300|N390')) AS uti,
       max(1) FILTER (seq_num <= 3 AND regexp_matches(icd_code, 'K81|K830|K851')) AS biliary,
       max(1) FILTER (seq_num <= 3 AND contains(icd_code, 'L0')) AS skin,
       max(1) FILTER (contains(icd_code, 'T80211')) AS clabsi,
       max(1) FILTER (contains(icd_code, 'T83511')) AS cauti,
       max(1) FILTER (contains(icd_code, 'T814')) AS ssi,
       max(1) FILTER (contains(icd_code, 'J95851')) AS vap
FROM diagnoses_icd
GROUP BY hadm_id
HAVING 1 IN (pneumonia, uti, biliary, skin)
