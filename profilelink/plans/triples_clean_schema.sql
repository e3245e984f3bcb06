WITH {{kg_ctes}}
SELECT s, p, o FROM kg_clean
WHERE NOT (contains(predicate, '#type') OR contains(predicate, '#subClassOf') OR contains(predicate, '#wasDerivedFrom')
           OR contains(predicate, 'owl') OR contains(predicate, '#domain') OR contains(predicate, '#range')
           OR contains(predicate, '#subPropertyOf'))
