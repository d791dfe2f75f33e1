-- uses: logged_fields
WITH requests AS (
    SELECT id AS log_id, map(list(name), list(number)) AS n, map(list(name), list(text)) AS t
    FROM logged_fields
    GROUP BY id
)
SELECT log_id, make_timestamp(epoch_us(logged_at)) AS logged_at,
       n['AMT_INCOME_TOTAL'] AS amt_income_total, n['AMT_CREDIT'] AS amt_credit, n['AMT_ANNUITY'] AS amt_annuity,
       n['DAYS_BIRTH'] AS days_birth, n['DAYS_EMPLOYED'] AS days_employed, n['DAYS_ID_PUBLISH'] AS days_id_publish,
       n['DAYS_LAST_PHONE_CHANGE'] AS days_last_phone_change, n['CNT_CHILDREN'] AS cnt_children,
       n['EXT_SOURCE_1'] AS ext_source_1, n['EXT_SOURCE_2'] AS ext_source_2, n['EXT_SOURCE_3'] AS ext_source_3,
       t['CODE_GENDER'] AS code_gender, t['FLAG_OWN_CAR'] AS flag_own_car,
       t['FLAG_OWN_REALTY'] AS flag_own_realty, t['NAME_EDUCATION_TYPE'] AS name_education_type,
       probability_of_default
FROM prediction_log JOIN requests USING (log_id)
