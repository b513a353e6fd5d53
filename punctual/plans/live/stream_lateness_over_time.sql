-- uses: lateness_over_time
SELECT * FROM lateness_over_time
