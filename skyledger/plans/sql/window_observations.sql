SELECT * FROM typed_observations WHERE obs_date BETWEEN DATE '2022-04-01' AND DATE '2024-03-31'
