-- uses: typed_details
SELECT response_id, product_id, name, code, price, original_price, category, parent_category, rating, sales,
       warranty, in_stock, availability, spec_summary, eshop, producer_id, category_id,
       breadcrumb_section, breadcrumb_category, breadcrumb_subcategory
FROM typed_details
