-- uses: layer_row_counts, check_results
SELECT
    unnest([
        'etl_runs', 'dataset_versions', 'snapshots', 'check_results', 'data_lineage', 'alerts', 'fact_sales', 'export'
    ]) AS object_name,
    unnest([2, 1, 1, 14, if(clean_rows > 0, 6, 0), alerts, clean_rows, clean_rows]) AS row_count
FROM (SELECT clean_rows, (SELECT if(bool_and(passed), 0, 2) FROM check_results) AS alerts FROM layer_row_counts)
