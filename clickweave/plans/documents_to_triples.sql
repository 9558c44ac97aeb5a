WITH {triples}
SELECT subject, predicate, object, is_node FROM triples
