FROM bronze_sales
