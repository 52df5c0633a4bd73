SELECT * FROM in_scope
