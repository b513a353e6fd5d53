-- uses: scored_pings
SELECT * FROM scored_pings WHERE abs(lateness_sec) < 1800
