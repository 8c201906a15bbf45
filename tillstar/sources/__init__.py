"""Reading extracts and deliveries; writing staging copies, the warehouse and JDBC tables."""
