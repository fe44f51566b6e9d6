SELECT DISTINCT COLUMNS('(.*)') AS 'competition_\1'
FROM (SELECT unnest(competition) FROM scorer_documents)
