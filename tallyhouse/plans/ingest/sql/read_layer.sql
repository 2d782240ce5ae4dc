-- uses: snapshot_source
SELECT * FROM snapshot_source
