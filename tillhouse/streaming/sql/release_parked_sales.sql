SELECT source_file, if(outcome = 'dropped', 'dropped', 'loaded') AS outcome, sum(line_count)::BIGINT AS line_count,
       sum(revenue) AS revenue
FROM {{streaming/stream_fact_append}}
GROUP BY 1, 2
