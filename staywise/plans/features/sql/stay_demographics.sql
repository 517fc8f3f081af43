-- Race group by keyword, the exact labels of the White group, and the admission flags of every stay.
SELECT stay_id,
       CASE WHEN regexp_matches(lower(race), 'white|portuguese|caucasian') THEN 'White'
            WHEN regexp_matches(lower(race), 'black|african american') THEN 'Black'
            WHEN regexp_matches(lower(race), 'hispanic|south american') THEN 'Hispanic'
            WHEN regexp_matches(lower(race), 'asian') THEN 'Asian'
            ELSE 'Other' END AS race_group,
       if(gender = 'F', 1, 0) AS sex_female,
       if(race IN ('WHITE', 'WHITE - BRAZILIAN', 'WHITE - EASTERN EUROPEAN', 'WHITE - OTHER EUROPEAN',
                   'WHITE - RUSSIAN', 'PORTUGUESE'), 1, 0) AS ethnicity_white,
       if(language = 'ENGLISH', 1, 0) AS eng_prof,
       if(insurance = 'Other', 1, 0) AS private_insurance,
       admission_type AS adm_type,
       if(a.hadm_id IS NULL, NULL,
          if(regexp_matches(admission_type, 'ELECTIVE|SURGICAL SAME DAY ADMISSION'), 1, 0)) AS adm_elective
FROM icustay_detail s LEFT JOIN admissions a ON a.hadm_id = s.hadm_id
