SELECT * FROM load_rows
