SELECT dr_no, weapon_used_cd, weapon_desc FROM reports WHERE is_firearm
