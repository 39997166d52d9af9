SELECT zip, lat, lon, income_text, income FROM geocode_rows JOIN income_rows ON zip = zip_code
