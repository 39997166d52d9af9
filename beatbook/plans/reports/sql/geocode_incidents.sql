SELECT dr_no, lat, lon, zipcode, zip FROM reports JOIN geocode_rows USING (lat, lon)
