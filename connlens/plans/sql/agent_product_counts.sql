-- Connections and distinct unquoted agents per product name (text before the first '/').
SELECT CASE WHEN agent IS NULL OR agent = '' THEN NULL ELSE split_part(agent, '/', 1) END AS product,
       count(*) AS connection_count, count(DISTINCT agent) AS distinct_agents
FROM (SELECT CASE WHEN length(browser) >= 2 AND starts_with(browser, '"') AND ends_with(browser, '"')
                  THEN replace(substr(browser, 2, length(browser) - 2), '""', '"') ELSE browser END AS agent
      FROM archive_rows)
GROUP BY product
