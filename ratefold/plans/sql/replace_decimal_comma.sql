-- Rate fields with every comma read as a point.
SELECT fetch_id, line_no, replace(txCompra, ',', '.') AS txCompra, replace(txVenda, ',', '.') AS txVenda, replace(parCompra, ',', '.') AS parCompra, replace(parVenda, ',', '.') AS parVenda FROM rate_lines
