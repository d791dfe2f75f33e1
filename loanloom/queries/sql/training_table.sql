-- uses: filled_numbers, labelled_fields
WITH numbers AS (SELECT id AS sk_id_curr, map(list(name), list(value)) AS n FROM filled_numbers GROUP BY id),
texts AS (SELECT id AS sk_id_curr, map(list(name), list(text)) AS t FROM labelled_fields GROUP BY id)
SELECT sk_id_curr, target,
       n['AMT_INCOME_TOTAL'] AS amt_income_total, n['AMT_CREDIT'] AS amt_credit, n['AMT_ANNUITY'] AS amt_annuity,
       n['DAYS_BIRTH'] AS days_birth, n['DAYS_EMPLOYED'] AS days_employed, n['DAYS_ID_PUBLISH'] AS days_id_publish,
       n['DAYS_LAST_PHONE_CHANGE'] AS days_last_phone_change, n['CNT_CHILDREN'] AS cnt_children,
       n['EXT_SOURCE_1'] AS ext_source_1, n['EXT_SOURCE_2'] AS ext_source_2, n['EXT_SOURCE_3'] AS ext_source_3,
       t['CODE_GENDER'] AS code_gender, t['FLAG_OWN_CAR'] AS flag_own_car,
       t['FLAG_OWN_REALTY'] AS flag_own_realty, t['NAME_EDUCATION_TYPE'] AS name_education_type,
       CASE WHEN application_train.days_employed = 365243 THEN 1 ELSE 0 END AS days_employed_anom
FROM application_train JOIN numbers USING (sk_id_curr) JOIN texts USING (sk_id_curr)
