-- The three campaign analyses, stacked.
-- uses: campaign_effectiveness, product_purchase_counts, post_message_purchases
SELECT 'effectiveness' AS section, campaign_id AS item_id, campaign_type, users_purchased AS total, conversion_rate
FROM campaign_effectiveness
UNION ALL SELECT 'product_purchases', product_pk, NULL, total, NULL FROM product_purchase_counts
UNION ALL SELECT 'post_message', user_id, NULL, purchased_products, NULL FROM post_message_purchases
          WHERE campaign_id = 57
