-- uses: reconcile_strict
SELECT event_date, source_rows, sink_rows, source_rows - sink_rows AS row_delta, expected_loss,
       source_sum, sink_sum, sum_delta,
       if(abs(unexplained_rows) <= 1, 'OK', 'MISMATCH') AS status,
       if(
           abs(unexplained_rows) <= 1, 'expected loss ~' || expected_loss || ' (bad+dupes)',
           'investigate'
       ) AS notes
FROM reconcile_strict s
WHERE s.status <> 'UNEXPECTED_DAY'
