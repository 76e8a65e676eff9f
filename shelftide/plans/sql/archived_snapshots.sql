-- uses: final_archive as payload_files, rebuilt_snapshots
SELECT * FROM rebuilt_snapshots
