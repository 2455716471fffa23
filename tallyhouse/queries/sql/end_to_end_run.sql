-- uses: silver_refine_sources, gold_build_marts, quality_report
SELECT 'bronze' AS layer, source AS name, bronze_rows AS n, 'WRITTEN' AS status
FROM silver_refine_sources
UNION ALL SELECT 'silver', source, table_rows, 'WRITTEN' FROM silver_refine_sources
UNION ALL SELECT 'quarantine', source, quarantined, 'WRITTEN' FROM silver_refine_sources
UNION ALL SELECT 'gold', mart, "rows", 'WRITTEN' FROM gold_build_marts
UNION ALL SELECT 'check', "check", failing_rows, result FROM quality_report
