SELECT * FROM scoped
