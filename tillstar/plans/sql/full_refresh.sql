SELECT (SELECT count(*) FROM pos_extract) AS rows, (SELECT count(*) FROM customers) AS customers,
       (SELECT count(*) FROM stores) AS stores, (SELECT count(*) FROM products) AS products,
       (SELECT count(*) FROM transactions) AS transactions, (SELECT count(*) FROM sales) AS sales
