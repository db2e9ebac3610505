-- uses: rate_by_module
SELECT code_module, fail_count, pass_count FROM rate_by_module
