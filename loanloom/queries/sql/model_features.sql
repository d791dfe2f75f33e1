-- The deployed model's features by position from 1, each with the field that it is derived from.
WITH listed AS (
    SELECT [0, place] AS sort_key, entry.name AS feature, replace(entry.name, '_ANOM', '') AS name,
           entry.saved_median, NULL AS level
    FROM model_manifest, unnest(numeric_features) WITH ORDINALITY AS numerics(entry, place)
    UNION ALL
    SELECT [place, level_place], entry.name || '_' || level, entry.name, NULL, level
    FROM model_manifest,
         unnest(categorical_features) WITH ORDINALITY AS categories(entry, place),
         unnest(entry.levels) WITH ORDINALITY AS levels(level, level_place)
)
SELECT row_number() OVER (ORDER BY sort_key) AS position, feature, name, saved_median, level FROM listed
