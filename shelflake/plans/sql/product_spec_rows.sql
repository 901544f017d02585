-- uses: latest_details, detail_parameters
SELECT product_id, group_no, param_no, param_name, param_value
FROM latest_details JOIN detail_parameters USING (response_id)
