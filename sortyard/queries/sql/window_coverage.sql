SELECT * FROM covered_spans
