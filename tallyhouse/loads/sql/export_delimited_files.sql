SELECT unnest(['csv', 'tsv']) AS file_format, * FROM raw_customers
