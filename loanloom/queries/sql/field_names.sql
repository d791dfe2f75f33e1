-- The fields of an application in order. The first eleven are numeric.
SELECT name, place, place <= 11 AS is_numeric
FROM unnest([
    'AMT_INCOME_TOTAL', 'AMT_CREDIT', 'AMT_ANNUITY', 'DAYS_BIRTH', 'DAYS_EMPLOYED', 'DAYS_ID_PUBLISH',
    'DAYS_LAST_PHONE_CHANGE', 'CNT_CHILDREN', 'EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3',
    'CODE_GENDER', 'FLAG_OWN_CAR', 'FLAG_OWN_REALTY', 'NAME_EDUCATION_TYPE'
]) WITH ORDINALITY AS fields(name, place)
