WITH {triples},
lits AS (
    SELECT subject, predicate, object,
        list_filter(regexp_split_to_array(lower(object), '[^\p{L}\p{Nd}]+'), lambda x: x <> '') AS words
    FROM triples WHERE predicate = 'type' AND NOT is_node
)
SELECT DISTINCT subject, predicate, object FROM lits WHERE list_has_all(words, ['page', 'view'])
