WITH RECURSIVE {{kg_identity}}
SELECT iri, group_id, count(*) OVER (PARTITION BY group_id) AS size FROM kg_groups
