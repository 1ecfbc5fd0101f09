-- Archived plans joined with the snapshot history.
typed AS (
    SELECT firm_id, kind, exported_on,
        TRY(make_date(CAST(regexp_extract(regexp_replace(label, '\s', '', 'g'), '^0*([0-9]+),([0-9]{4})$', 2) AS BIGINT),
                  CAST(regexp_extract(regexp_replace(label, '\s', '', 'g'), '^0*([0-9]+),([0-9]{4})$', 1) AS BIGINT), 1)) AS closing_month,
        list_transform([m1, m2, m3, m4, m5, m6, m7, m8, m9, m10, m11, m12, m13, m14, m15],
            lambda x: TRY_CAST(regexp_replace(x, '[\s$,]', '', 'g') AS DOUBLE)) AS plan
    FROM plan_archive WHERE regexp_matches(regexp_replace(label, '\s', '', 'g'), '^0*([1-9]|1[0-2]),[0-9]{4}$')
), archived AS (
    SELECT firm_id, kind, closing_month, count(DISTINCT plan) AS exports,
        arg_max(plan, {'at': exported_on, 'order': list_transform(plan, lambda x: {'known': x IS NOT NULL, 'x': coalesce(x, 0)})}) AS plan
    FROM typed GROUP BY ALL
),
complete_history AS (
SELECT coalesce(h.firm_id, a.firm_id) AS firm_id, coalesce(h.kind, a.kind) AS kind,
    coalesce(h.closing_month, a.closing_month) AS closing_month,
    CASE WHEN h.firm_id IS NULL THEN 'archive' ELSE 'snapshot' END AS source,
    CASE WHEN h.firm_id IS NULL THEN a.plan ELSE h.plan END AS plan,
    coalesce(list_sum(CASE WHEN h.firm_id IS NULL THEN a.plan ELSE h.plan END[1:12]), 0) AS sum12,
    coalesce(list_sum(CASE WHEN h.firm_id IS NULL THEN a.plan ELSE h.plan END[1:15]), 0) AS sum15,
    coalesce(a.exports, 0) AS exports
FROM history h FULL JOIN archived a
    ON h.firm_id = a.firm_id AND h.kind = a.kind AND h.closing_month = a.closing_month
)
