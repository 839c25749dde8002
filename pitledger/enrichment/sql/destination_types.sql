SELECT unnest([5, 6, 7, 12, 13, 20, 28, 33]) AS type_code
