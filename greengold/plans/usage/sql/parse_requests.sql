SELECT day, time, doi FROM {{delivered_requests}}
