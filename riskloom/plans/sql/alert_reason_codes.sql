WITH RECURSIVE typical AS (
    SELECT feature AS reason, position AS replaced,
           list_sort(list(x[position]))[(count(x[position]) + 1) // 2] AS substitute
    FROM feature_names LEFT JOIN featured ON source = 'history' GROUP BY feature, position
),
trials AS (
    SELECT row_id, version, margin, x, typical.*
    FROM scored_silver JOIN featured USING (source, row_id), typical WHERE score > 0.5
),
detours AS (
    SELECT row_id, replaced, version, tree, node FROM trials JOIN tree_nodes USING (version) WHERE node = 0
    UNION ALL
    SELECT row_id, replaced, version, tree,
           2 * node + if(coalesce(if(position = replaced, substitute, x[position]) < threshold, missing_left), 1, 2)
    FROM detours JOIN trials USING (row_id, replaced, version) JOIN tree_nodes USING (version, tree, node)
    WHERE feature IS NOT NULL
),
altered AS (
    SELECT row_id, replaced, sum(leaf ORDER BY tree) AS altered_margin
    FROM (SELECT row_id, replaced, tree, leaf FROM detours JOIN tree_nodes USING (version, tree, node)
          WHERE feature IS NULL
          UNION ALL SELECT row_id, replaced, -1, base_margin FROM trials JOIN model_versions USING (version))
    GROUP BY ALL
)
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY margin - altered_margin DESC, replaced))::INT AS place,
       reason AS feature, x[replaced] AS feature_value, margin - altered_margin AS margin_drop
FROM trials JOIN altered USING (row_id, replaced)
WHERE margin_drop > 0
QUALIFY place <= 3
