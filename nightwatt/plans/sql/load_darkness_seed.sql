SELECT month_num, day_num, darkness_hours FROM darkness_daily
