-- uses: rate_by_early_failure, rate_by_prev_attempts, rate_by_click_quartile, rate_by_imd_band, rate_by_module, rate_by_presentation
WITH rates (factor, level, fail_count, pass_count, fail_rate, pass_rate) AS (
    SELECT 'code_module', * FROM rate_by_module
    UNION ALL SELECT 'code_presentation', * FROM rate_by_presentation
    UNION ALL SELECT 'click_bin', * FROM rate_by_click_quartile
    UNION ALL SELECT 'early_failed_assessment', * FROM rate_by_early_failure
    UNION ALL SELECT 'num_of_prev_attempts', * FROM rate_by_prev_attempts
    UNION ALL SELECT 'imd_band', * FROM rate_by_imd_band)
FROM rates
