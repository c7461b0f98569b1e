SELECT line_id, gl_account, code_of(gl_account) AS account_code FROM ap_ledger
