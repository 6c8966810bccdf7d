-- Committed lines of the metric sink folders, byte for byte.
SELECT c.folder, l.line FROM sink_lines l JOIN ({committed_files}) c ON c.path = l.path
WHERE regexp_matches(c.folder, '/data/metrics/[^/]+$')
