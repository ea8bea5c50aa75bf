SELECT message_ts::DATE AS message_date, count(*) AS versions, count(DISTINCT id) AS loans,
       count(*) FILTER (_op IN ('c', 'r')) AS creates, count(*) FILTER (_op = 'u') AS updates,
       count(*) FILTER (_op = 'd') AS deletes, count(*) FILTER (_op = 'u' AND unchanged) AS idle_updates
FROM {versions_in_order}
GROUP BY ALL
