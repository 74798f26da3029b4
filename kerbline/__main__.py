from kerbline.cli import main

main()
