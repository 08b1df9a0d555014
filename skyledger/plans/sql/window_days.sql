SELECT DATE '2022-04-01' + n::INTEGER AS obs_date FROM range(731) AS days(n)
