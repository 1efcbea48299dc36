-- Listed files that a feed reads.
SELECT file_name, feed, modified_at FROM route_landing_files WHERE feed IS NOT NULL
