-- The numbers and names of the indicators that are set for each screening.
WITH cells AS (
    SELECT screening_id, name, value,
           list_position(['sex', 'age_cat', 'race', 'c_charge_degree', 'c_charge_desc', 'r_charge_degree'], name) AS no
    FROM risk_screenings
    UNPIVOT (value FOR name IN (sex, age_cat, race, c_charge_degree, c_charge_desc, r_charge_degree))
), numbered AS (
    SELECT *, (dense_rank() OVER (ORDER BY no, value) - 1)::INT AS code FROM cells
), encoded AS (
    SELECT screening_id, list(code ORDER BY code) AS hot_indexes, list(name || '_' || value ORDER BY code) AS hot_names
    FROM numbered
    GROUP BY screening_id
)
SELECT screening_id, (SELECT count(DISTINCT code) FROM numbered)::INT AS n_indicators,
       coalesce(hot_indexes, []) AS hot_indexes, coalesce(hot_names, []) AS hot_names
FROM risk_screenings LEFT JOIN encoded USING (screening_id)
