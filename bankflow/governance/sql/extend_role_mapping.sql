SELECT role_name, customer_id FROM role_mapping
UNION ALL
VALUES ('sales_team', 'CUST001'), ('sales_team', 'CUST002'), ('marketing_team', 'CUST003')
