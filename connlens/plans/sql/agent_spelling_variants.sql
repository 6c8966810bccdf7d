-- Legacy-quoted and plain spellings of each (unquoted) agent.
SELECT agent, sum(CASE WHEN agent <> browser THEN 1 ELSE 0 END) AS quoted_rows,
       sum(CASE WHEN agent = browser THEN 1 ELSE 0 END) AS plain_rows
FROM (SELECT browser, CASE WHEN length(browser) >= 2 AND starts_with(browser, '"') AND ends_with(browser, '"')
                           THEN replace(substr(browser, 2, length(browser) - 2), '""', '"') ELSE browser END AS agent
      FROM archive_rows WHERE browser IS NOT NULL)
GROUP BY agent
