-- uses: checked_polls
SELECT * FROM checked_polls WHERE reason IS NOT NULL
