select * from {{episodes}}
