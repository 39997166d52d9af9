SELECT lat, lon, zipcode, zip FROM geocode_rows
