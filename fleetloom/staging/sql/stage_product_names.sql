SELECT item_no, $text(item, '$') AS product_name FROM feed_items WHERE product = 'all'
