-- uses: labelled_histories
SELECT upper(name) AS segment, round(value, 6) AS value, target
FROM (SELECT target, COLUMNS(* EXCLUDE (sk_id_curr, target, used_credit_history))::DOUBLE FROM labelled_histories)
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (target))))
