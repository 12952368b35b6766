-- uses: checked_features
SELECT poll_id, seq, id, reason,
  EXISTS (SELECT 1 FROM checked_features later
          WHERE later.id = bad.id AND later.reason IS NULL AND later.feed_no > bad.feed_no)
    AS recovered
FROM checked_features bad
WHERE reason IS NOT NULL
