-- uses: row_diff
SELECT api_number, sum(n_old * n_new)::BIGINT AS n_shared,
       sum(if(side = 'left_only', n_old, 0))::BIGINT AS n_old_only,
       sum(if(side = 'right_only', n_new, 0))::BIGINT AS n_new_only
FROM row_diff
GROUP BY api_number HAVING bool_or(side <> 'both')
