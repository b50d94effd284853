SELECT * FROM prior_vault ANTI JOIN erased USING (user_id)
