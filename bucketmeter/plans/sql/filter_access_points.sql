SELECT bucket, name FROM own_access_points
