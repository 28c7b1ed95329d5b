WITH rb AS (SELECT iri, resource_id, ids, label, category FROM (
  SELECT *, row_number() OVER (PARTITION BY iri ORDER BY updated_at DESC, resource_id) AS rn,
         count(*) OVER (PARTITION BY iri) AS ids FROM resources) WHERE rn = 1)
SELECT iri, resource_id, ids FROM rb
