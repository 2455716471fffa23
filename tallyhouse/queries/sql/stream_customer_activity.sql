-- uses: activity_summary
SELECT * FROM activity_summary
