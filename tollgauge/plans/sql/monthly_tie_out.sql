-- Raw against mart rows and money, per fact and month.
SELECT
    fact_table,
    date_trunc('month', day)::DATE AS m,
    count(*) AS raw_rows,
    sum(copies)::BIGINT AS mart_rows,
    count(*) FILTER (copies = 0) AS dropped_rows,
    sum(greatest(copies - 1, 0))::BIGINT AS extra_rows,
    coalesce(sum(amount), 0) AS raw_amt,
    coalesce(sum(amount * copies), 0) AS mart_amt,
    bool_and(copies = 1) AS passed
FROM (SELECT *, if(plans > 0 AND dates > 0, customers, 0) AS copies FROM $fact_rows)
GROUP BY fact_table, m
