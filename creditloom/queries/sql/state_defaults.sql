-- The default limits for each listed state and product.
SELECT entry AS state_key, product_key,
    (good + if(list_name = 'state_group_1', 0, 50000))::DOUBLE AS good_default,
    (bad + if(list_name = 'state_group_1', 0, 50000))::DOUBLE AS bad_default
FROM policy_lists
JOIN (
    SELECT *, unnest(state_groups) AS group_no
    FROM (VALUES
        ('IGL 1', 200000, 175000, [1, 2, 3]),
        ('MTL', 200000, 175000, [1, 2, 3]),
        ('IGL 2', 250000, 200000, [1, 2, 3]),
        ('MTL R', 250000, 200000, [1, 2, 3]),
        ('CTL', 250000, 250000, [1, 2, 3]),
        ('IGL3Y', 250000, 200000, [3]),
        ('IGL3Y-90', 250000, 200000, [3])) products(product_key, good, bad, state_groups)
) ON list_name = 'state_group_' || group_no
