SELECT * FROM snapshot_rows
WHERE lower(platform) IN (SELECT lower(@STRIP(platform)) FROM dashboard_platforms)
   OR NOT EXISTS (FROM dashboard_platforms)
