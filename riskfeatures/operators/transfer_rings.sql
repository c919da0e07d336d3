-- Connected components of the transfer graph since 2022-01-01, direction ignored.
WITH RECURSIVE t AS (
    SELECT from_binary_user_id AS f, to_binary_user_id AS r, amount_usd, transaction_time AS ts FROM transfers
    WHERE transaction_time >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND from_binary_user_id IS NOT NULL AND to_binary_user_id IS NOT NULL
), e AS (
    SELECT f AS u, r AS v FROM t UNION SELECT r, f FROM t
), reach(node, other) AS (
    SELECT u, u FROM e
    UNION
    SELECT reach.node, e.v FROM reach JOIN e ON e.u = reach.other
), comp AS (
    SELECT node, min(other) AS component_id FROM reach GROUP BY 1
), sizes AS (
    SELECT component_id, COUNT(*) AS n FROM comp GROUP BY 1
), inside AS (
    SELECT comp.component_id, COUNT(*) AS n FROM t JOIN comp ON comp.node = t.f GROUP BY 1
)
SELECT comp.node AS binary_user_id, comp.component_id, CAST(sizes.n AS BIGINT) AS component_size,
       CAST(coalesce(inside.n, 0) AS BIGINT) AS component_transfers
FROM comp JOIN sizes USING (component_id) LEFT JOIN inside USING (component_id)
